"""Column expressions for UTC time handling, raw value parsing and customer segmentation."""
