"""hubplan: delivery demand and hub planning as Spark DataFrame jobs.

Subpackages:
  sources    table readers with explicit schemas, CSV / JSON sinks
  functions  scalar column expressions (time, text, geo, JSON)
  operators  DataFrame -> DataFrame building blocks
  plans      end-to-end jobs that read the stored tables and return results
  streaming  incremental and Structured Streaming forms of the demand,
             weather and store-directory jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
