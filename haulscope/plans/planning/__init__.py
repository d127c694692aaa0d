"""Rule-based network planning and plan-versus-actual comparisons."""
