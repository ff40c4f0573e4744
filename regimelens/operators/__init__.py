"""DataFrame operators: cleaning, aggregation, segmentation, reports, series and models."""
