"""Geospatial analytics: map layers, GPS tracks and pack detection."""
