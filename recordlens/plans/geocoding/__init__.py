"""Address geocoding and gazetteer maintenance."""
