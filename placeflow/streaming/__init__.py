"""The jobs kept current from streams.

Each job reads its input tables as file streams, applies the same column
steps as the batch job, keeps its state in a checkpoint folder under the
shared folder, and can stop and restart at any point without losing or
repeating rows.  The functions run the stream until every available input
file is processed (``availableNow``) and return the current result.
"""
