"""Column -> Column rules. Every function here builds a JVM-side expression; none runs Python
per row, so the rules fuse into whole-stage generated code."""
