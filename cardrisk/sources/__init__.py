"""Table schemas, readers and the de-duplicated history views."""
