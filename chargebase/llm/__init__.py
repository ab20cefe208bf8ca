"""Jobs that prepare text for training language models: cleaning, de-duplication, privacy,
mixing and packing. Nothing else in the library imports this subpackage."""
