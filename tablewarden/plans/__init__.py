"""Generate testcases from declared models, build a check plan from them and compute its measures."""
