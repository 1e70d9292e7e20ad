"""Models that predict next-game points. Rows stay on executors; only aggregates are collected."""
