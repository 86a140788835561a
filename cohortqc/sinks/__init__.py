"""Writers of the pipeline's outputs."""
