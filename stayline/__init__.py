"""Panel analytics for ICU stay series on Spark: merge landed chart lines, cut stays at onset, fill, profile, snapshot, train and score."""
