"""Analytics on the trip fact table: sampling, sketches, segmentation, predictive models and zone graph analysis."""
