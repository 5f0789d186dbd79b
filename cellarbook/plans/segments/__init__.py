"""Segmentation of products into premium and ordinary by price z-score."""
