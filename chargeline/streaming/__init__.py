"""Structured Streaming jobs over the export-file and correction-notice feeds.

Each job reads its feed as a file stream with a declared schema, keeps progress in a streaming
checkpoint and writes through an idempotent sink, so a restart neither loses nor repeats a
batch.  The jobs run with an ``availableNow`` trigger: they process what has landed, in as many
batches as the source yields, and stop.
"""
