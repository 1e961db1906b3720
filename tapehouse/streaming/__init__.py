"""Live tables built on Structured Streaming.

Orders can arrive months late and must still be counted, which rules out watermarks. These jobs
therefore keep no executor state: each micro-batch is aggregated with regular batch code and merged
into the affected day partitions. Memory usage stays constant however long a stream runs, and hot
keys benefit from map-side aggregation and skew handling.
"""
