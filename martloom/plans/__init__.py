"""Mart definitions and the lazy DataFrame plans that flatten source tables into marts."""
