"""Reading the raw inputs and the settlement store."""
