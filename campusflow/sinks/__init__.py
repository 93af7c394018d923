"""Writers: reports, checkpoints, dated audit copies and keyed changes to
stored tables."""
