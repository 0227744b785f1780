"""DataFrame transformations for the core models and dashboard reports."""
