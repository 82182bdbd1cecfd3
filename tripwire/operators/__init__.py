"""Detection operators: rule fan-out, anchored windows, watermark, measures, results."""
