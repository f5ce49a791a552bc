"""Line-oriented scripts shipped to executors by the script map/reduce job."""
