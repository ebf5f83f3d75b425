"""DataFrame transformations for personnel data integration and analysis."""
