"""Fast approximate aggregates from mergeable sketches, in one scan with no shuffle of input rows."""
