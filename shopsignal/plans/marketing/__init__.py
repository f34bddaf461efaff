"""Ad click analytics, click-fraud capping and app promotion channel metrics."""
