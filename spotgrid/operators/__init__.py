"""Composable DataFrame transformations for price extraction."""
