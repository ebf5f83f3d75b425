"""Writers for the tables and files consumed downstream."""
