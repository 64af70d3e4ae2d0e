"""Build orchestration: writing marts in dependency order, resuming interrupted runs, and refreshing marts."""
