"""Diagnostics that explain daily check failures and detect issues those checks miss."""
