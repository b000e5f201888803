"""Models trained on cleaned customer and purchase data."""
