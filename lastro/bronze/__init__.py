"""The Bronze layer: each landing document is validated as a whole, then appended as received."""
