"""Graph queries: connected components, entity resolution and routing."""
