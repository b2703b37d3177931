"""Streaming queries that update stored tables as export files arrive.

Events can arrive a week late and must not be dropped, so these streams do not use watermarks.
Each stream resumes from its checkpoint and processes micro-batches idempotently.
"""
