"""Readers and writers: raw inputs by name with declared schemas, and stored tables."""

from regimelens.sources.tables import (read_archetype_guidance, read_fills_raw,
                                       read_regime_guidance, read_sentiment_raw, read_table,
                                       read_view_filters)

__all__ = ["read_archetype_guidance", "read_fills_raw", "read_regime_guidance",
           "read_sentiment_raw", "read_table", "read_view_filters"]
