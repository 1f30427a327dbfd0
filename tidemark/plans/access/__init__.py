"""Read access to the store: denormalised views, ad hoc scans and SQL, and vendor metrics."""
