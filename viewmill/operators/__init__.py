"""DataFrame operators shared by jobs and reports. Each handles data skew from hot keys."""
