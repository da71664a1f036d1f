"""Silver-layer analytics beyond the dashboard: engagement, segment history, playback, households and estimates."""
