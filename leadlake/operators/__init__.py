"""Composable DataFrame operators of the funnel pipeline."""
