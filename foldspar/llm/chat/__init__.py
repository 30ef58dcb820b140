"""Render conversations as training text with a loss mask, using a small sandboxed template language."""
