"""Byte-level byte pair encoding (BPE): convert texts to token ids and back."""
