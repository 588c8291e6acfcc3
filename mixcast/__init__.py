"""mixcast: forecast category mixes from event data with Spark.

The package rolls raw events (here: baseball pitches) up into per entity and
period features, pairs each period with the next, compares a persistence
baseline with multinomial and gradient-boosted models out of time, and writes
forecasts that sum to one, plus the report tables built on them.

Layout:
    spec        the category preset (pitch codes to fastball, breaking ball, off-speed)
    sources     declared schemas, table readers, CSV readers and writers
    functions   column expressions (labels, safe ratios, report formatting)
    operators   DataFrame -> DataFrame building blocks
    plans       named jobs and queries over a folder of tables
    streaming   the Structured Streaming refresh of the feature table
"""

from mixcast.spec import PITCH_MIX, Category, MixSpec

__all__ = ["PITCH_MIX", "Category", "MixSpec"]
