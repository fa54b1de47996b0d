"""Reports on the forecast and its inputs."""
