"""Corpus-preparation operators: filtering, de-duplication, tokenising, packing and archives."""
