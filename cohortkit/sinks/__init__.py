"""Writers for releases and audit files, and verification of written releases."""
