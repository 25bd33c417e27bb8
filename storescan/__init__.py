"""Discover online storefronts in web-crawl archives, maintain a registry and analyse them."""

__version__ = "0.1.0"
