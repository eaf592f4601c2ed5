"""DataFrame-to-DataFrame operators: dedupe, keyed state, merges, ranking,
change history.  None of them writes; storage lives in ``paddock.sinks``."""
