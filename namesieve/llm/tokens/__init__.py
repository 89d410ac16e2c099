"""Tokenisation with pretrained vocabularies."""
