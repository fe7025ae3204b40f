"""The gazetteer pipelines, expressed as DataFrame transformations."""
