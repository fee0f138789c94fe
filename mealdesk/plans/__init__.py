"""Logical plans for the chat fact table, its components and its daily checks."""
