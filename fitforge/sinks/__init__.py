"""Writers: JSON records with a metadata document, CSV, relational tables."""
