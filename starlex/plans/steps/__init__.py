"""Individual steps of the report jobs, for inspecting intermediate results."""
