"""Reusable DataFrame operators the models are composed from."""
