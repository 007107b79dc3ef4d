from pulseband.cli import main

main()
