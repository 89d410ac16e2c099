"""Screening with Structured Streaming.

Each job returns a configured ``DataStreamWriter``. Start it with the trigger of your choice, or
pass it to :func:`~namesieve.streaming.feeds.run_available_now` to process all available data and
stop. All jobs resume from their checkpoint directory and handle replayed batches safely.
"""
