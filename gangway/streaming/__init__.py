"""Structured Streaming jobs for passenger data.

Each job takes ``(spark, data_dir, output_dir=None)``, processes the available files and returns
its persisted result. Rerunning it with the same ``output_dir`` resumes from the checkpoint.

No job sets a watermark, because late messages must never be dropped. State therefore grows with
the number of distinct keys, and is kept in RocksDB rather than on the heap.
"""
