"""DataFrame -> DataFrame operators: encoding, features, segmentation, profiling, selection, ranking."""
