"""Readers for landing files, and the warehouse that stores and publishes tables."""
