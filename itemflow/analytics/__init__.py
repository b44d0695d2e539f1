"""Dashboard tables, behaviour analyses and models, computed from the item table."""
