"""The route network: stop search, journey planning and reachability analysis."""
