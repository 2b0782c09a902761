"""Load orchestration and state management."""
