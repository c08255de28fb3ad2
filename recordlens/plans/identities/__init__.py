"""Advertiser identity resolution: person labels, label corrections and record linkage."""
