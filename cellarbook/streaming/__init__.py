"""Streaming jobs that update results incrementally as exports arrive.

Each ``maintain_*`` function takes streaming DataFrames and a folder, and starts a query that keeps
a Parquet table there up to date. Restarting with the same folder resumes from the checkpoint.
Rows can arrive weeks late and must not be dropped, so no job uses a watermark. State that grows
with the data is therefore kept in the stored tables rather than in executor memory.

Each ``stream_*`` function replays historical data through one of these jobs.
"""
