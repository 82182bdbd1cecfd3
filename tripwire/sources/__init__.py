"""Readers for alert, message and rule tables and streams."""
