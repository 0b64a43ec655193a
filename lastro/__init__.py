"""Lastro: Bronze, Silver and Gold layers for an online shop, and the analyses built on them."""

__version__ = "0.1.0"
