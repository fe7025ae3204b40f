"""Models trained by Spark jobs on the gazetteer and on free-text addresses."""
