"""Clients for the language and embedding models that the jobs call."""
