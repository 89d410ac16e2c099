"""Supervised learning from moderator reviews.

Each job trains on the reviews before a cutoff time and is evaluated on the remaining ones.
"""
